"""Screening settings.

A frozen dataclass holds every threshold, list and score of the screen.
The defaults: high amount 10000, at most 5
transactions per account in 60 s, transactions older than one hour are
late.  Operators turn the values into literals, so Catalyst folds them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# ISO codes the screen accepts, compared after upper-casing (no trimming).
VALID_CURRENCIES = (
    "USD", "EUR", "GBP", "JPY", "CAD", "AUD", "CHF", "CNY", "AED",
    "IRR", "TRY", "SAR", "SGD", "HKD", "NOK", "SEK", "DKK", "NZD",
)

# Substrings that mark a merchant name as suspicious (matched in lower case).
SUSPICIOUS_KEYWORDS = (
    "casino", "gambling", "lottery", "bitcoin", "crypto",
    "adult", "pawn", "payday", "loan shark",
)

# Amounts that are suspicious when paid online.
ROUND_AMOUNTS = (500.0, 1000.0, 2000.0, 3000.0, 5000.0, 10000.0)

# Prefix of blocked accounts; the explicit list below is covered by it.
BLACKLIST_PREFIX = "ACC_BLACKLIST_"
BLACKLIST = tuple(f"ACC_BLACKLIST_{i:03d}" for i in range(1, 21))


@dataclass(frozen=True)
class ScreenConfig:
    """Settings of the screening job.

    ``score_mode`` picks how one risk score is derived from several fired
    rules: ``"lowest"`` keeps the smallest fired score, which is what the
    screen has always stored, while ``"highest"`` keeps the largest, the
    documented intent of the score.

    ``velocity_bucket_s`` is the time slice the velocity count is split into
    so that one busy account spreads over many tasks; it must be at least
    ``window_s``.  Rows in the last ``window_s`` of a slice are copied into
    the next one, so the extra shuffle volume is about
    ``window_s / velocity_bucket_s``.
    """

    high_amount: float = 10000.0
    max_tx: int = 5
    window_s: int = 60
    late_hours: float = 1
    future_ms: int = 300_000
    structuring_low: float = 9000.0
    structuring_high: float = 9999.99
    round_amounts: tuple = ROUND_AMOUNTS
    valid_currencies: tuple = VALID_CURRENCIES
    suspicious_keywords: tuple = SUSPICIOUS_KEYWORDS
    blacklist_prefix: str = BLACKLIST_PREFIX
    blacklist: tuple = BLACKLIST
    min_account_length: int = 3
    score_mode: str = "lowest"
    velocity_score: int = 85
    velocity_bucket_s: int = 900
    scores: dict = field(default_factory=lambda: dict(DEFAULT_SCORES))

    def __post_init__(self):
        if self.score_mode not in ("lowest", "highest"):
            raise ValueError("score_mode must be 'lowest' or 'highest'")
        if self.window_s <= 0 or self.max_tx < 0:
            raise ValueError("window_s must be positive and max_tx non-negative")

    @property
    def window_ms(self) -> int:
        return int(self.window_s) * 1000

    @property
    def late_ms(self) -> int:
        return int(round(float(self.late_hours) * 3_600_000))

    @property
    def bucket_ms(self) -> int:
        return max(int(self.velocity_bucket_s), int(self.window_s)) * 1000


# Risk score of each rule, by fraud type.
DEFAULT_SCORES = {
    "MISSING_REQUIRED_FIELDS": 95,
    "BLACKLISTED_ACCOUNT": 100,
    "INVALID_AMOUNT": 90,
    "INVALID_ACCOUNT_FORMAT": 85,
    "STRUCTURING": 80,
    "HIGH_AMOUNT": 75,
    "INVALID_CURRENCY": 70,
    "SUSPICIOUS_MERCHANT": 65,
    "FUTURE_TIMESTAMP": 60,
    "ROUND_NUMBER_ONLINE": 55,
    "LATE_TRANSACTION": 40,
}

VELOCITY_FRAUD = "VELOCITY_FRAUD"


def number_text(x: float) -> str:
    """Setting as it appears in messages: integral values without a point."""
    x = float(x)
    return str(int(x)) if x.is_integer() else repr(x)
