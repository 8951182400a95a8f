"""Small synthetic test tables that cover the edge cases the schemas allow.

Values are drawn from short lists, so ties, duplicates and boundary values are common. Each table
has one hot key, any non-ID column may be null, and some timestamps fall in the daylight saving
gap of the test time zone. The malformed numbers and codes are intentional.
"""

import random
from datetime import datetime, timedelta

from tests.support import write_input_file
from wanderscore import schemas

COUNTRY_CODES = ["JA", "JA", "JA", "TH", "US", "ja", " JA", "", "한국"]
STATES = ["no_state", "no_state", "no_state", "HI", ""]
AIRPORTS = [
    "ICN",
    "ICN",
    "ICN",
    "NRT",
    "NRT",
    "BKK",
    "nrt",
    "NRT ",
    "KJFK",
    "",
    "NRT\n",
]
CURRENCY_UNITS = [
    "USD",
    "USD",
    "USD",
    "USD",
    "JPY",
    "JPY(100)",
    "EUR",
    "usd",
    " EUR",
    "",
    "😀😀😀😀",
]
INVALID_NUMBERS = [
    "",
    "N/A",
    "NaN",
    "Infinity",
    "12d",
    "0x1p3",
    "1e999",
    "１２",
    "1.2.",
    "7\n",
    "\t7",
]
EDGE_CASE_NUMBERS = ["0", "-3", "+1,200", " 1,163.5 ", "1.2e3", ".5", "900."]
JAMO = "\u1112\u1161\u11ab"
TEXTS = [
    "",
    " ",
    "날씨 ",
    'say "hi", \\N',
    "two\nlines",
    "a\r\nb",
    "😀",
    JAMO,
    "가" * 5000,
]
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(hours=2, minutes=30),
    timedelta(hours=23, microseconds=7),
]
DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30)
MIDNIGHT = datetime(2024, 1, 31)


class EdgeCaseTableGenerator:
    """Generates rows for all eight input tables from a random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, output_dir: str) -> str:
        tables = [
            (schemas.RAW_EXCHANGE, self.rate, 2500),
            (schemas.RAW_FLIGHT_QUOTES, self.quote, 4000),
            (schemas.RAW_CLIMATE, self.climate_record, 1500),
            (schemas.RAW_SEOUL_WEATHER, self.reading, 200),
            (schemas.PLACE_STATIC, self.place, 200),
            (schemas.EXCHANGE_HISTORY, self.exchange_snapshot, 120),
            (schemas.FLIGHT_PRICE_HISTORY, self.flight_snapshot, 150),
            (schemas.WEATHER_HISTORY, self.weather_snapshot, 200),
        ]
        for spec, make_row, n_rows in tables:
            rows = [make_row(row_index) for row_index in range(n_rows)]
            if spec is schemas.RAW_CLIMATE:
                rows += self.random.choices(rows[:20], k=300)
            self.random.shuffle(rows)
            write_input_file(output_dir, spec, rows[::2])
            write_input_file(output_dir, spec, rows[1::2])
        return output_dir

    def pick(self, choices, nulls: float = 0.06):
        return None if self.random.random() < nulls else self.random.choice(choices)

    def time_near(
        self, start: datetime, day_offsets, nulls: float = 0.06
    ) -> datetime | None:
        time_of_day = self.random.choices(TIMES_OF_DAY, [8, 1, 1])[0]
        return self.pick(
            [start + timedelta(self.random.choice(day_offsets)) + time_of_day], nulls
        )

    def number_text(self) -> str | None:
        typical = [f"{self.random.randrange(3600, 4800) / 4:,}"]
        return self.pick(
            self.random.choices(
                [typical, INVALID_NUMBERS, EDGE_CASE_NUMBERS], [8, 1, 1]
            )[0]
        )

    def rate(self, row_index: int) -> dict:
        unit = "NEW" if row_index < 3 else self.pick(CURRENCY_UNITS)
        row = {name: self.number_text() for name in schemas.RATE_STRING_COLUMNS}
        row["basic_rate"] = {"EUR": "1,433.17", "usd": "N/A"}.get(
            unit, row["basic_rate"]
        )
        return row | {
            "raw_exchange_id": f"r{row_index}",
            "result_code": self.pick([1, 1, 1, 1, 2]),
            "currency_unit": unit,
            "currency_name": self.pick(TEXTS[:-1]),
            "write_date": self.pick([DST_GAP_TIMESTAMP]),
            "rate_date": self.time_near(MIDNIGHT, [-325, *range(-70, 3)]),
        }

    def quote(self, row_index: int) -> dict:
        batch_id, day_offset = self.random.choice(
            [
                ("a", 0),
                ("b", 0),
                ("b", 0),
                ("z", -3),
                ("", -20),
                ("c", -325),
                (None, -1),
            ]
        )
        if row_index < 10:
            batch_id, day_offset = "small", -2
        minutes = self.random.choice([-10, 0, 10, 20, 30.01, 45, 150, 150])
        written_at = MIDNIGHT + timedelta(days=day_offset, minutes=minutes)
        lead_days = [-1, 0, 6, 7, 173, 174, 175, 180, 181, 182, 184, 187, 188, 194, 195]
        return {
            "quote_id": row_index,
            "api_call_id": "undated" if 10 <= row_index < 50 else batch_id,
            "write_date": None if 10 <= row_index < 50 else self.pick([written_at]),
            "query_origin_place": self.pick(AIRPORTS),
            "query_destination_place": self.pick(AIRPORTS),
            "quote_first_departure_date": self.time_near(
                MIDNIGHT + timedelta(day_offset), lead_days
            ),
            "min_price": self.pick(
                [-1, 0, 20, 80, 100, 100, 100.5, 125, 300, 301, 9000]
            ),
        }

    def climate_record(self, _: int) -> dict:
        null_rate = self.random.choice([0.1, 0.1, 0.6, 1])
        scale = self.random.choice([1, 1, 60])
        row = {
            name: self.pick(range(-8, 40 * scale if "total" in name else 40), null_rate)
            for name in schemas.MEASURES
        }
        month = datetime(
            self.random.choice([2016, 2021, 2023]), self.random.randint(1, 12), 1
        )
        boundary_dates = [
            datetime(2016, 12, 30),
            datetime(2016, 12, 30, 0, 0, 0, 1),
            DST_GAP_TIMESTAMP,
            MIDNIGHT,
        ]
        return row | {
            "station_id": self.pick(
                ["s1", "s1", "s2", "S2", "", " s1", "NULL", 'a,"b"\nc']
            ),
            "country": self.pick(COUNTRY_CODES),
            "state": self.pick(STATES),
            "measure_date": self.pick([month] * 20 + boundary_dates),
            "write_date": self.pick(
                [datetime(2022, 12, 31), datetime(2023, 1, 1), DST_GAP_TIMESTAMP]
            ),
        }

    def reading(self, row_index: int) -> dict:
        base_date = datetime(2023, 3, 12)
        return {
            "raw_weather_seoul_id": f"w{row_index}",
            "temperature": self.pick([-999, -4, 0, 7, 7.5, 10]),
            "temperature_max": self.pick([-999, 12]),
            "write_date": self.time_near(base_date, range(-3, 2)),
            "forcast_date": self.time_near(base_date, range(-1, 2)),
        }

    def place(self, row_index: int) -> dict:
        creation_times = [
            datetime(2022, 1, 1),
            datetime(2023, 5, 31, 23, 59, 59),
            datetime(2023, 6, 1),
        ]
        return {
            "place_id": self.random.choice(["p", "P", "ｐ", "😀"]) + str(row_index),
            "country_code": self.pick([*COUNTRY_CODES, "th ", "XX"]),
            "state_code": self.pick([*STATES, "hi"], nulls=0.5),
            "airport1": self.pick([*AIRPORTS, " bkk", "XXX"]),
            "currency_unit": self.pick([*CURRENCY_UNITS, "jpy", "😀😀😀", "XXX"]),
            "title_kor": self.pick(TEXTS),
            "subtitle": self.pick(TEXTS),
            "created": self.random.choice(creation_times),
        }

    def snapshot(self, spec: schemas.HistorySpec, row_index: int) -> dict:
        day_offsets = [-700, -325, -245, -61, -60, -31, -30, -3, 0]
        built_at = self.time_near(MIDNIGHT, day_offsets, nulls=0)
        created_at = self.random.choice([built_at, built_at, datetime(2024, 1, 26, 6)])
        full_id = f"{spec.id_prefix}_{row_index}_{built_at:%Y%m%d%H%M%S}"
        return {
            spec.id_column: str(row_index) if row_index < 3 else full_id,
            "score": self.pick([-30, 19, 67, 79, 80, 89, 90, 100], nulls=0.15),
            "created": created_at,
            "date_to_show": datetime.combine(created_at, datetime.min.time()),
        }

    def exchange_snapshot(self, row_index: int) -> dict:
        return self.snapshot(schemas.EXCHANGE_HISTORY, row_index) | {
            "currency_unit": self.pick(CURRENCY_UNITS),
            "today_rate": self.pick([0.1, 1163.5, 1e-7]),
            "rate_description": self.pick(TEXTS),
        }

    def flight_snapshot(self, row_index: int) -> dict:
        return self.snapshot(schemas.FLIGHT_PRICE_HISTORY, row_index) | {
            "airport_id": "ONE" if row_index == 5 else self.pick(AIRPORTS),
            "flight_today_minimum": self.pick([-1, 100, 200, 301]),
            "flight_today_average": self.pick([250, 400]),
            "flight_price_description": self.pick(TEXTS),
        }

    def weather_snapshot(self, row_index: int) -> dict:
        reasons = ["good", "rain", "snow", "tempHigh", "tempLow", "justNotGood", "RAIN"]
        return self.snapshot(schemas.WEATHER_HISTORY, row_index) | {
            "country": self.pick(COUNTRY_CODES),
            "state": self.pick(STATES),
            "target_month": self.pick([1, 2, 2, 2, 4, 6]),
            "reason_bad": self.pick(reasons),
            "rain_days": self.pick([0, 9], nulls=0.3),
            "place_average": self.pick(range(-8, 15)),
            "rain_penalty": self.pick([0.0, 1 / 3]),
            "description": self.pick(TEXTS),
        }
