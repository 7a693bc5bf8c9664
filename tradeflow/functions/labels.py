"""Column rules that label activity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def side_balance(buy_ops: Column, sell_ops: Column) -> Column:
    """BUY when buys outnumber sells, SELL for the reverse, else TIE."""
    return (F.when(buy_ops > sell_ops, F.lit("BUY"))
            .when(sell_ops > buy_ops, F.lit("SELL"))
            .otherwise(F.lit("TIE")))
