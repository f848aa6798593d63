"""Column expressions shared by the operators: rounding and the JSON codec."""

from feedledger.functions.codec import encode_payload, parse_payload, utf8_text
from feedledger.functions.rounding import half_up_round, times_rate

__all__ = ["encode_payload", "half_up_round", "parse_payload", "times_rate", "utf8_text"]
