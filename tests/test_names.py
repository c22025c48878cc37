"""Vendor names matched by their rarest parts, against a comparison of every pair."""

import random
import time

from bidsift.functions.names import match_names


def by_comparison(wanted, names):
    last = {name: place for place, name in enumerate(names)}
    found = []
    for name in wanted:
        partial = None
        if name not in last:
            partial = next((last[other] for other in last if name in other or other in name), None)
        found.append({"exact": last.get(name), "partial": partial})
    return found


def test_matches_equal_comparison():
    chance = random.Random(21)
    for _ in range(3000):
        letters = "abcd "[: chance.randint(1, 5)]
        wanted, names = (
            ["".join(chance.choices(letters, k=chance.randint(1, 8))) for _ in range(chance.randint(0, 9))] for _ in range(2)
        )
        assert match_names(wanted, names) == by_comparison(wanted, names)


def test_page_with_very_many_vendors():
    chance = random.Random(22)
    names = [f"{chance.choice(['sri', 'new', 'om'])} traders no {i} pvt ltd" for i in range(20_000)]
    wanted = [name.removesuffix(" pvt ltd") if i % 2 else name + " under pma" for i, name in enumerate(names)]
    started = time.process_time()
    found = match_names(wanted, names)
    assert time.process_time() - started < 30
    some = chance.sample(range(20_000), 40)
    assert [found[i] for i in some] == by_comparison([wanted[i] for i in some], names)
