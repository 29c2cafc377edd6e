import functools
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetwatch.llm import token_files
from fleetwatch.llm.token_files import TokenFile, index_tokens, read_tokens, write_tokens

WORD_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up: signs, digits, combining marks and separators next to letters.
ODD = ["", None, "  ", "it's a don't'x 'tis I'll-go", "a.b,c..d 12ab3 x|y||z", "é ́e a\x85b c\x1cd\x0be", "ΣΑΣ' İstanbul İ,! ǅß, ﬁ é,è.ÿ1×2÷3", "\x00a\x00", "日本語abc,日本"]


_tokenizer = functools.cache(Tokenizer.from_file)


def _ids(path, text, end_id):
    return _tokenizer(path).encode(text or "", add_special_tokens=False).ids + ([] if end_id is None else [end_id])


@pytest.mark.parametrize("path,by_word,end_id", [(WORD_TOKENIZER, True, 2), (WORD_TOKENIZER, False, None), (BYTE_TOKENIZER, False, 50256)])
def test_round_trip_in_order(spark, documents, prose, tmp_path, monkeypatch, path, by_word, end_id):
    monkeypatch.setattr(token_files, "FRAME_IDS", 1000)
    texts = ODD + [prose(n, n) for n in range(1, 40)] + [prose(3000)]
    rows = [(1000 - 7 * i, t) for i, t in enumerate(texts)] + [(None, "no id"), (5, "twice"), (5, "twice")]
    files = write_tokens(documents(rows), str(tmp_path / "ids"), path, end_id, by_word, file_bytes=2000)
    assert files.count() > 1
    got = sorted(read_tokens(index_tokens(files)).collect(), key=lambda r: (r.start, r.n_tokens))
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert sorted((r.doc_id is not None, r.doc_id or 0) for r in got) == [(i is not None, i or 0) for i, _ in want]
    held = {}
    start = 0
    for r in got:
        assert (r.start, len(r.ids)) == (start, 4 * r.n_tokens)
        start += r.n_tokens
        held[r.doc_id] = np.frombuffer(r.ids, "<u4").tolist()
    assert held == {i: _ids(path, t, end_id) for i, t in rows}


def test_only_wanted_frames_are_decompressed(spark, documents, prose, tmp_path):
    files = write_tokens(documents({i: prose(50, i) for i in range(20)}), str(tmp_path / "ids"), WORD_TOKENIZER).coalesce(1)
    index = index_tokens(files)
    row = index.where("doc_id = 7").first()
    f = TokenFile(row.path)
    with open(row.path, "rb") as source:
        data = bytearray(source.read())
    # Damage made for the test: every frame but that of the wanted document.
    own = range(f.offsets[row.place], f.offsets[row.place] + f.packed[row.place])
    for i in range(int(f.packed.sum())):
        if i not in own:
            data[i] ^= 0xFF
    with open(row.path, "wb") as target:
        target.write(data)
    assert np.frombuffer(read_tokens(index.where("doc_id = 7")).first().ids, "<u4").tolist() == _ids(WORD_TOKENIZER, prose(50, 7), None)
    with pytest.raises(Exception):
        TokenFile(row.path).ids((row.place + 1) % len(f.keys))


def test_no_documents(spark, documents, tmp_path):
    files = write_tokens(documents({}), str(tmp_path / "ids"), WORD_TOKENIZER)
    assert read_tokens(index_tokens(files)).count() == 0
