import random

from tessera.operators.ranges import overlapping_ranges

SCHEMA = "range_id long, owner string, lo long, hi long, lo_inclusive boolean, hi_inclusive boolean"


def brute(rows):
    def inc(r):
        lo = (r[2] or 0) + (0 if r[4] else 1)
        hi = (r[3] or 0) - (0 if r[5] else 1)
        return lo, hi

    out = set()
    for a in rows:
        for b in rows:
            if a[0] < b[0]:
                (al, ah), (bl, bh) = inc(a), inc(b)
                if al <= bh and bl <= ah:
                    out.add((a[0], b[0], a[1], b[1]))
    return out


def test_fixed_cases(spark):
    rows = [
        (1, "a", 0, 999999, True, True), (2, "b", 1000000, 1999999, True, True),
        (3, "c", 0, 10, True, True), (4, "d", 10, 20, True, True), (5, "e", 0, 10, True, False),
        (6, "f", None, 500, True, True), (7, "g", 9000000, 9000000, True, True),
    ]
    got = {tuple(r) for r in overlapping_ranges(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute(rows)
    assert (1, 2, "a", "b") not in got and (3, 4, "c", "d") in got and (4, 5, "d", "e") not in got


def test_random_ranges_match_all_pairs(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(80):
        lo = rnd.choice([None, rnd.randrange(-50, 5000)])
        hi = rnd.choice([None, rnd.randrange(-50, 5000), rnd.randrange(0, 1 << 40)])
        rows.append((i, f"o{i % 5}", lo, hi, rnd.random() < 0.7, rnd.random() < 0.7))
    got = {tuple(r) for r in overlapping_ranges(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute(rows)
