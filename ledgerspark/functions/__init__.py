"""Column expressions used throughout the ledger jobs."""

from ledgerspark.functions.money import MONEY, RATE, convert, to_money, to_rate
from ledgerspark.functions.codes import currency_class, pad_currency_code
from ledgerspark.functions.dates import parse_mixed_date
from ledgerspark.functions.text import decode_line, is_null_token, ledger_prefix
from ledgerspark.functions.ledger import side_sign, signed_movement

__all__ = [
    "MONEY",
    "RATE",
    "convert",
    "to_money",
    "to_rate",
    "currency_class",
    "pad_currency_code",
    "parse_mixed_date",
    "decode_line",
    "is_null_token",
    "ledger_prefix",
    "side_sign",
    "signed_movement",
]
