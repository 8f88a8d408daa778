"""A sort order that lets Parquet statistics skip data for two columns at once."""

from pyspark.sql import DataFrame

_Z_ORDER_BITS = 31


def sort_by_z_order(
    rows: DataFrame, partition: str, first: str, second: str
) -> DataFrame:
    """Sort each task's rows by `partition`, then along a Z-order curve over two integer columns.

    The low bits of the two are interleaved, so any run of sorted rows covers a narrow range of
    both. The order needs no statistics of the data, and is thus the same for every load.
    """
    interleaved = " | ".join(
        f"(shiftleft({first} & {1 << bit}L, {bit + 1}) | shiftleft({second} & {1 << bit}L, {bit}))"
        for bit in range(_Z_ORDER_BITS)
    )
    # A sort evaluates its expressions in every comparison, so they are made columns first.
    placed = rows.selectExpr(
        "*",
        f"shiftright({first}, {_Z_ORDER_BITS}) AS _first_high",
        f"shiftright({second}, {_Z_ORDER_BITS}) AS _second_high",
        f"{interleaved} AS _curve",
    )
    order = placed.columns[len(rows.columns) :]
    return placed.sortWithinPartitions(partition, *order).drop(*order)
