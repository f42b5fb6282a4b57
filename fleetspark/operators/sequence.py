"""Scans along each key's rows that stay balanced when one key holds most rows.

A window over all rows of a key runs in one task, so a single busy vehicle would serialise
the job. Rows of keys with more than ``PIECE_ROWS`` rows are therefore cut by time into
pieces, wide or narrow as their busiest hour demands; any other key is one piece. A window
works inside a piece, and what it needs from the pieces before or after it comes from one
summary row per piece. Summaries exist for cut keys only, so a batch without a busy key is
an ordinary window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.functions.timecols import micros_between
from fleetspark.session import ensure_checkpoint_dir

#: Rows of a key beyond which it is cut, and the rows that a piece should have at most.
PIECE_ROWS = 2_000_000
#: Summaries are broadcast up to this many; beyond, Spark chooses the join.
BROADCAST_PIECES = 500_000
HOUR_US = 3_600_000_000
_PIECE, _WIDTH = "_piece", "_piece_width"


@dataclass(frozen=True)
class Pieces:
    """``rows`` cut into pieces; ``within`` is the ordered window inside a piece."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    busy: list[dict]

    @property
    def within(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _PIECE).orderBy(*[F.col(c).asc_nulls_first() for c in self.order])

    @property
    def place(self) -> Column:
        """A row's place in the order, comparable between rows."""
        return F.struct(*[F.col(c) for c in self.order])

    def carry(self, rows: DataFrame, **wanted: tuple[Column, Callable[[Column, WindowSpec], Column]]) -> DataFrame:
        """Add to ``rows`` what they need from other pieces of their key.

        Each name has an aggregate that summarises a piece, and a function of that summary
        over the key's pieces in order. It is null where the key has one piece.
        """
        summary = rows.groupBy(*self.keys, _PIECE).agg(*[total.alias(name) for name, (total, _) in wanted.items()])
        if not self.busy:
            return rows.withColumns({name: F.lit(None).cast(summary.schema[name].dataType) for name in wanted})
        for key in self.keys:
            values = {b[key] for b in self.busy}
            if None not in values and len(values) <= 1000:
                # Reaches the scan, so that only the busy keys are read again.
                summary = summary.where(F.col(key).isin(*values))
        along = Window.partitionBy(*self.keys).orderBy(_PIECE)
        carried = summary.where(F.col(_PIECE).isNotNull()).select(
            *[F.col(k).alias(f"_of_{k}") for k in (*self.keys, _PIECE)], *[over(F.col(name), along).alias(name) for name, (_, over) in wanted.items()]
        )
        if sum(b["pieces"] for b in self.busy) <= BROADCAST_PIECES:
            carried = F.broadcast(carried)
        same = F.lit(True)
        for k in self.keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
        joined = rows.join(carried, same & (F.col(_PIECE) == F.col(f"_of_{_PIECE}")), "left")
        return joined.drop(*[f"_of_{k}" for k in (*self.keys, _PIECE)])


def cut(
    rows: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    sizes: DataFrame | None = None,
    piece_rows: int | None = None,
    keep: bool = False,
) -> Pieces:
    """Cut ``rows`` into pieces per ``key`` along ``order``, whose first column is a time.

    ``sizes`` has the rows by which busy keys are found; it defaults to ``rows``, but a table
    that holds them all and is cheaper to read serves as well. Rows without a time come first;
    they are cut by the second column of the order if that holds whole numbers. Rows of one
    key with the same time always share a piece. With ``keep``, rows that had to be cut are
    written out, for scans that carry several times and would compute them each time.
    """
    keys, order = (key,) if isinstance(key, str) else tuple(key), tuple(order)
    piece_rows = piece_rows or PIECE_ROWS
    sizes = rows if sizes is None else sizes
    tie = order[1] if len(order) > 1 and isinstance(rows.schema[order[1]].dataType, (T.LongType, T.IntegerType)) else None
    per_hour = sizes.groupBy(*keys, F.date_trunc("hour", order[0]).alias("_hour")).agg(F.count(F.lit(1)).alias("_n"))
    hours = micros_between(F.min("_hour"), F.max("_hour")) / HOUR_US + 1
    width = F.greatest(F.lit(1), (F.lit(float(HOUR_US) * piece_rows) / F.max(F.when(F.col("_hour").isNotNull(), F.col("_n")))).cast("long"))
    # At most one key per ``piece_rows`` rows of the table.
    busy = per_hour.groupBy(*keys).agg(F.sum("_n").alias("n"), width.alias(_WIDTH), hours.alias("hours")).where(F.col("n") > piece_rows)
    found = [
        {**r.asDict(), _WIDTH: r[_WIDTH] or HOUR_US, "pieces": r["n"] // piece_rows + 1 + int((r["hours"] or 0) * HOUR_US // (r[_WIDTH] or HOUR_US))}
        for r in busy.collect()
    ]
    if not found:
        return Pieces(rows.withColumn(_PIECE, F.lit(None).cast("long")), keys, order, [])
    schema = T.StructType([T.StructField(f"_of_{k}", rows.schema[k].dataType) for k in keys] + [T.StructField(_WIDTH, T.LongType())])
    widths = rows.sparkSession.createDataFrame([tuple(b[k] for k in (*keys, _WIDTH)) for b in found], schema)
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    since_epoch = micros_between(F.expr("TIMESTAMP_NTZ'1970-01-01'"), F.col(order[0]))
    untimed = F.lit(-(1 << 62)) + (F.floor(F.col(tie) / piece_rows).cast("long") if tie else F.lit(0))
    piece = F.when(F.col(_WIDTH).isNotNull(), F.coalesce(F.floor(since_epoch / F.col(_WIDTH)).cast("long"), untimed))
    cut_rows = rows.join(F.broadcast(widths), same, "left").withColumn(_PIECE, piece).drop(_WIDTH, *[f"_of_{k}" for k in keys])
    if keep:
        ensure_checkpoint_dir(rows.sparkSession)
        cut_rows = cut_rows.checkpoint()
    return Pieces(cut_rows, keys, order, found)


def earlier_total(total: Column, along: WindowSpec) -> Column:
    """For :meth:`Pieces.carry`: the sum over all earlier pieces."""
    return F.sum(total).over(along.rowsBetween(Window.unboundedPreceding, -1))


def latest_known(last: Column, along: WindowSpec) -> Column:
    """For :meth:`Pieces.carry`: the summary of the nearest earlier piece that has one."""
    return F.last(last, ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, -1))


def with_previous(
    rows: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
    sizes: DataFrame | None = None,
    piece_rows: int | None = None,
) -> DataFrame:
    """Add ``prefix + v`` for each column ``v`` of ``values``: its value on the key's previous row.

    Rows are ordered per ``key`` by ``order`` ascending, nulls first. ``has_previous`` tells
    whether a previous row exists, since its value may be null. See :func:`cut` for the rest.
    """
    pieces = cut(rows, key, order, sizes, piece_rows)
    carried = F.struct(*[F.col(v).alias(v) for v in values])
    out = pieces.carry(
        pieces.rows.withColumn("_before", F.lag(carried).over(pieces.within)),
        _carried=(F.max_by(carried, pieces.place), lambda last, along: F.lag(last).over(along)),
    ).withColumn("_before", F.coalesce("_before", "_carried"))
    return out.withColumns({"has_previous": F.col("_before").isNotNull(), **{prefix + v: F.col(f"_before.{v}") for v in values}}).drop("_before", "_carried", _PIECE)
