"""Token counts against the tokenizer library run on whole texts."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tablewright.llm.token_counts import count_tokens
from tests.llm.texts import as_table, corpus

MORE = ["a<|endoftext|> b  c<|endoftext|><|endoftext|>", "it's  we'll\n\n x\t\ty ", "  ", "​zero​ width", "12345 6,7 ½ ²", "é é", "　wide　　space"]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


def test_counts_match_the_library(spark, definition):
    rows = [*corpus(), *((1000 + i, t) for i, t in enumerate(MORE))]
    tokenizer = Tokenizer.from_str(definition)
    found = {r["doc_id"]: r for r in count_tokens(as_table(spark, rows), definition).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        expected = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (found[i]["n_bytes"], found[i]["n_tokens"], found[i]["over_limit"]) == (len((text or "").encode()), expected, expected > 512), (i, text)


def test_repeated_rows_and_empty_table(spark, definition):
    found = count_tokens(as_table(spark, [(1, "a b"), (1, "a b"), (None, "a b")]), definition).collect()
    assert [r["n_tokens"] for r in found] == [2, 2, 2]
    assert count_tokens(as_table(spark, []), definition).count() == 0
