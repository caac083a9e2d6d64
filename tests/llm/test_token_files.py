import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetpulse.llm.token_files import pack_ids, read_ids, read_token_files, write_token_files
from fleetpulse.llm.tokens import tokenizer_file
from fleetpulse.session import new_work_dir
from tests.llm.conftest import ODD


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 400), max_size=1500), st.data())
def test_any_run_of_ids_reads_back(ids, data):
    levels = pack_ids(np.array(ids, "<u4"))
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert read_ids(levels, start, stop).tolist() == ids[start:stop]


def test_files_hold_the_ids_of_whole_texts_in_order(spark, odd_documents):
    path, name = new_work_dir(spark, "test"), tokenizer_file("byte_bpe_50k.json")
    write_token_files(odd_documents, path, name)
    got = read_token_files(spark, path).orderBy("start").collect()
    encode, at, want = Tokenizer.from_file(name).encode, 0, []
    for doc_id, text in sorted(ODD, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert [tuple(r) for r in got] == want
    empty = new_work_dir(spark, "test")
    write_token_files(odd_documents.limit(0), empty, name)
    assert read_token_files(spark, empty).count() == 0
