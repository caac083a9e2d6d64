import numpy as np
import pandas as pd
import pytest

from fleetpulse.llm.tables import whole_groups


@pytest.mark.parametrize("batch", [1, 7, 1000])
def test_groups_stay_whole_and_tables_small_whatever_the_batches(batch):
    sizes = [1, 3, 40, 2, 2, 1, 9, 1, 1, 1, 25, 1]
    big = 2**60  # neighbouring keys that doubles can't tell apart
    rows = pd.DataFrame({"one": big + np.repeat(np.arange(len(sizes)) // 2, sizes), "two": np.repeat(np.arange(len(sizes)) % 2, sizes),
                         "row": np.arange(sum(sizes))})
    tables = list(whole_groups((rows[k:k + batch] for k in range(0, len(rows), batch)), ["one", "two"], 10))
    assert pd.concat(tables)["row"].tolist() == rows["row"].tolist()
    groups = [set(zip(t["one"], t["two"])) for t in tables]
    assert sum(map(len, groups)) == len(sizes)
    assert all(len(t) < 10 + max(sizes) for t in tables) and len(tables) > 3


def test_no_rows_give_no_tables():
    empty = pd.DataFrame({"one": np.zeros(0, np.int64)})
    assert list(whole_groups(iter([]), ["one"], 10)) == list(whole_groups(iter([empty]), ["one"], 10)) == []
