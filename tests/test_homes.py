"""Matched homes against comparing all pairs of addresses."""

from __future__ import annotations

import collections
import os
import random

import pandas as pd
import pytest

from parcelspark.operators.homes import matched_homes
from parcelspark.plans import market

from conftest import table_folder

SCHEMA = "sale_id long, paon string, saon string, street string, postcode string, town_city string"


def one_error(a: str, b: str) -> bool:
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]]
        return len(at) == 1 or swapped
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def matches(a: tuple, b: tuple) -> bool:
    """Whether two tidied (street, postcode, town) of the same house and flat match."""
    differing = [i for i in range(3) if a[i] != b[i] or (i == 0 and a[0] == "")]
    if len(differing) > 1:
        return False
    return all(one_error(a[i], b[i]) or (i == 0 and "" in (a[0], b[0])) for i in differing)


def brute_force(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    text = lambda value: "" if value is None or value != value else value.upper().strip(" ")
    leader, units = {row[0]: row[0] for row in rows}, collections.defaultdict(list)

    def find(i: int) -> int:
        while leader[i] != i:
            i = leader[i]
        return i

    for sale, paon, saon, street, postcode, town in rows:
        place = (text(street), text(postcode).replace(" ", ""), text(town))
        if text(paon) and place[1] and place[2]:
            units[text(paon), text(saon)].append((sale, place))
    for unit in units.values():
        by_place = collections.defaultdict(list)
        for sale, place in unit:
            by_place[place].append(sale)
        places = list(by_place)
        for i, one in enumerate(places):
            pairs = [(by_place[one][0], other) for other in by_place[one][1:]]
            pairs += [(by_place[one][0], by_place[two][0]) for two in places[i + 1 :] if matches(one, two)]
            for a, b in pairs:
                a, b = sorted((find(a), find(b)))
                leader[b] = a
    sizes = collections.Counter(find(i) for i in leader)
    return {i: (find(i), sizes[find(i)]) for i in leader}


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_homes_equal_brute_force(spark, name):
    folder = table_folder(name)
    sales = pd.read_parquet(os.path.join(folder, "home_sales.parquet"))
    rows = list(sales[["sale_id", "paon", "saon", "street", "postcode", "town_city"]].itertuples(index=False, name=None))
    got = {r.sale_id: (r.home_id, r.n_sales) for r in market.matched_homes(spark, folder).collect()}
    assert got == brute_force(rows)


def test_planted_typing_errors_are_joined_and_neighbours_are_not(spark):
    """Made up for the test: random errors in few short texts, so that many almost match."""
    draw = random.Random(5)

    def typed(text: str) -> str:
        i, letter = draw.randrange(len(text)), draw.choice("AB1")
        return draw.choice([text, text, text[:i] + text[i + 1 :], text[:i] + letter + text[i:], text[:i] + letter + text[i + 1 :],
                            text[:i] + text[i : i + 2][::-1] + text[i + 2 :]])

    rows = []
    for sale in range(700):
        place = [draw.choice(texts) for texts in (["ABBA", "BABA", "ABAB", None], ["A11", "B1 1", "AB1"], ["BATH", "BATHAB"])]
        rows.append((sale, draw.choice("12"), draw.choice([None, " ", "flat 1", "FLAT 1 "]), *[p and typed(p) for p in place]))
    rows += [(700, None, None, "ABBA", "A11", "BATH"), (701, None, None, "ABBA", "A11", "BATH"), (702, "1", None, "ABBA", None, "BATH")]
    got = {r.sale_id: (r.home_id, r.n_sales) for r in matched_homes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows)
    assert matched_homes(spark.createDataFrame([], SCHEMA)).collect() == []
