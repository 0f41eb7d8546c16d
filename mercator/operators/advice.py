"""Which summary tables are worth their space.

Every set of the grouping columns is a question that a dashboard can ask and a
summary that can be stored. A summary answers all questions about its columns
or fewer of them, and costs as many rows as it has. Summaries are chosen one
after the other, each time the one that saves most reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = ["month", "trade_type", "province", "destination", "hs_chapter", "hs_heading"]
#: All summaries together may have so many rows for each row of the fact.
SIZE_LIMIT = 0.25

ADVICE = "step int, summary string, row_count long, saved_rows long"


def summary_sizes(fact: DataFrame) -> tuple[int, dict[frozenset, int]]:
    """Rows of the fact, and of a summary by each set of columns.

    The fact is reduced to its distinct combinations once; the sets are counted
    from those.
    """
    rows = fact.withColumn("month", F.trunc("date", "month")).groupBy(*COLUMNS).agg(F.count("*").alias("n"))
    cube = rows.cube(*COLUMNS).agg(F.grouping_id().alias("left_out"), F.sum("n").alias("n"))
    counted = {r.left_out: (r.size, r.n) for r in cube.groupBy("left_out").agg(F.count("*").alias("size"), F.sum("n").alias("n")).collect()}
    sizes = {}
    for left_out in range(1 << len(COLUMNS)):
        columns = frozenset(c for i, c in enumerate(reversed(COLUMNS)) if not left_out >> i & 1)
        sizes[columns] = counted.get(left_out, (0, 0))[0] if columns else 1
    return counted.get((1 << len(COLUMNS)) - 1, (0, 0))[1] or 0, sizes


def choose_summaries(fact_rows: int, sizes: dict[frozenset, int], limit: float = SIZE_LIMIT) -> list[tuple[int, str, int, int]]:
    """(step, summary, row_count, saved_rows) of each summary worth storing."""
    names = {s: ",".join(c for c in COLUMNS if c in s) for s in sizes}
    cost, room, chosen = dict.fromkeys(sizes, fact_rows), limit * fact_rows, []
    while True:
        options = []
        for summary, size in sizes.items():
            if size <= room:
                saved = sum(max(0, cost[question] - size) for question in sizes if question <= summary)
                options.append((-saved, size, names[summary], summary))
        if not options or min(options)[0] == 0:
            return chosen
        saved, size, name, summary = min(options, key=lambda o: o[:3])
        chosen.append((len(chosen) + 1, name, size, -saved))
        room -= size
        cost.update({q: min(cost[q], size) for q in sizes if q <= summary})


def summary_advice(fact: DataFrame, limit: float = SIZE_LIMIT) -> DataFrame:
    """The summaries to store, best first, and the rows that each saves over all questions together."""
    return fact.sparkSession.createDataFrame(choose_summaries(*summary_sizes(fact), limit), ADVICE)
