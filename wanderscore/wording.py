"""User-facing Korean messages. These strings are published data and must not be altered."""

# Today's exchange rate relative to its long-term average.
RATE_LEVELS = {
    "low": "환율이 낮은 편이에요.",
    "high": "환율이 높은 편이에요.",
    "fair": "환율이 적절해요.",
}

# Direction of the exchange rate trend.
RATE_TRENDS = {
    "keeps_rising": "환율이 계속 오르고 있어요.",
    "rose": "환율이 최근 올랐어요.",
    "keeps_falling": "환율이 계속 내리고 있어요.",
    "fell": "환율이 최근 내렸어요.",
    "steady": "환율이 큰 변화가 없어요.",
}

# "The lowest fare now is ... won, the average ... won."
FARE_TEMPLATE = "지금의 최저가는 %d원, 평균 가격은 %d원이에요"

# "Weather", and the opening words "A month from now".
WEATHER_TITLE = "날씨"
WEATHER_OPENING = "한 달 뒤는"

# "... is the best time" and "... is a suitable time to travel".
BEST_SEASON = "가장 즐기기 좋은 시기에요."
GOOD_SEASON = "여행하기 적당한 시기에요."

# Messages for poor travel weather, keyed by the reason for the low score.
POOR_SEASONS = {
    "rain": "비가 많이 와 조금 불편한 시기에요.",
    "snow": "눈이 많이 와 조금 불편한 시기에요.",
    "tempHigh": "많이 더워 여행하기 불편한 시기에요.",
    "tempLow": "많이 추워 여행하기 불편한 시기에요.",
    "justNotGood": "여행하기 조금 불편한 날씨에요.",
}

# How the region's temperature compares with Korea's today.
HOME_COMPARISONS = {
    "lowerHere": "지금의 한국 기온보다는 낮아요.",
    "higherHere": "지금의 한국 기온보다는 높아요.",
    "similar": "지금의 한국 기온과 비슷해요",
}
