"""Running counts read and put out a key's records chunk by chunk."""

import pandas as pd

from recordflow.streaming.keyed import _Counts


class Held:
    def __init__(self, value):
        self.value = value

    def getValueState(self, name, schema):
        return self

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_a_chunk_is_put_out_before_the_next_is_read():
    read = []

    def chunks():
        for n in range(3):
            read.append(n)
            yield pd.DataFrame({"offset": [2 * n, 2 * n + 1], "key": "hot"})

    state, counts = Held((5,)), _Counts()
    counts.init(state)
    for n, out in enumerate(counts.handleInputRows(("hot",), chunks(), None)):
        assert len(read) == n + 1
        assert out["count"].tolist() == [6 + 2 * n, 7 + 2 * n]
    assert state.value == (11,)
