"""Flight quotes: validation, round-trip pricing and fare history."""
