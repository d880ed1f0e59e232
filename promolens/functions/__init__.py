"""Column expressions shared by the operators."""

from promolens.functions.keyvalue import kv_lookup, kv_int
from promolens.functions.money import round_money

__all__ = ["kv_lookup", "kv_int", "round_money"]
