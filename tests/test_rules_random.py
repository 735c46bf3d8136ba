"""Scalar rules agree with their plain-Python statement on many generated inputs (one Spark job each)."""

from __future__ import annotations

import datetime as dt
import random

from fleetcare.functions.rules import WHITE_SPACE, strip_ws

SEED = 20240401


def _numberish(rng: random.Random) -> str:
    alphabet = "0123456789.+-eE _,xNaInf" + "\t 　"
    core = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8)))
    if rng.random() < 0.4:
        core = f"{rng.choice(['', '-', '+'])}{rng.randint(0, 10**6)}{rng.choice(['', '.', '.5', 'e2', 'E-3'])}"
    pad = "".join(rng.choice(" \t\n ") for _ in range(rng.randint(0, 2)))
    return pad + core + pad


def test_strip_matches_python(spark):
    rng = random.Random(SEED + 3)
    pool = WHITE_SPACE + "ab c​﻿"
    values = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 6))) for _ in range(2000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: r["s"] for r in df.select("i", strip_ws("v").alias("s")).collect()}
    assert got == {i: v.strip() for i, v in enumerate(values)}
