"""Column expressions shared by the operators and the SQL functions."""

from tabula.functions.tokens import TOKEN_PATTERN, tokens
from tabula.functions.sql import register_functions

__all__ = [
    "TOKEN_PATTERN",
    "tokens",
]
