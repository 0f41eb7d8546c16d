"""How demanding the products are that a province specialises in."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.operators.comparison import comparative_advantage

#: Share of a province's score that it has without any speciality.
BASE_SCORE = 0.1

SCORES = "year int, kind string, code string, links long, score double"


def balanced_scores(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores of provinces and chapters from the table of which specialises in which.

    A chapter scores high if few and only able provinces make it, a province if
    it makes chapters that score high. Both are recomputed from each other
    until they no longer change.
    """
    linked = linked.astype(float)
    province = np.ones(len(linked))
    while True:
        chapter = 1 / (linked.T @ (1 / province))
        new = BASE_SCORE + linked @ (chapter / (1 + chapter))
        if np.allclose(new, province, rtol=1e-13, atol=0):
            return new, 1 / (linked.T @ (1 / new))
        province = new


def score_year(links: pd.DataFrame) -> pd.DataFrame:
    """Scores of one year; its links are at most as many as provinces times chapters."""
    table = pd.crosstab(links["province"], links["hs_chapter"])
    province, chapter = balanced_scores(table.to_numpy() > 0)
    parts = [("province", table.index, table.sum(axis=1), province), ("chapter", table.columns, table.sum(axis=0), chapter)]
    frames = [pd.DataFrame({"kind": kind, "code": code, "links": n.to_numpy(), "score": s}) for kind, code, n, s in parts]
    return pd.concat(frames).assign(year=links["year"].iloc[0])[["year", "kind", "code", "links", "score"]]


def economic_complexity(fact: DataFrame) -> DataFrame:
    """Scores of the provinces and chapters of every year, from what each province specialises in."""
    advantage = comparative_advantage(fact)
    links = advantage.where((F.col("value") > 0) & (F.col("rca") >= 1 - 1e-9)).select("year", "province", "hs_chapter")
    return links.groupBy("year").applyInPandas(score_year, SCORES)
