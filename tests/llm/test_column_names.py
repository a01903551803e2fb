"""Operators that add columns leave callers' columns alone, whatever they are called."""

import re
from pathlib import Path

import pytest

import recordflow.llm
from recordflow.llm import decontamination, language, mixing, secrets, sharding, simhash
from tests.llm.rows import clashing, documents

FOLDER = Path(recordflow.llm.__file__).parent


def shards(docs):
    return sharding.assign_shards(docs, 3)


def benchmark(docs):
    return decontamination.find_benchmark(docs, docs.sparkSession.createDataFrame(
        [(1, "the quick brown fox")], "item_id long, text string"))


def languages(docs):
    return language.identify(docs, language.learn(docs))


@pytest.mark.parametrize("operator, module", [
    (mixing.plan_mix, "mixing"), (mixing.mix, "mixing"), (secrets.find_secrets, "secrets"),
    (shards, "sharding"), (benchmark, "decontamination"), (languages, "language"),
    (simhash.drop_near_duplicates, "simhash")])
def test_callers_columns_come_back(spark, operator, module):
    docs = documents(spark)
    added = set(operator(docs).columns) - set(docs.columns)
    # Every short text in a module's code could be the name of one of its columns.
    known = set(re.findall(r'"([a-z_]+)"', (FOLDER / f"{module}.py").read_text()))
    names = sorted(known - set(docs.columns) - added - {"text", "lang"})
    rows = operator(clashing(docs, *names)).collect()
    assert rows and all(row[name] == "kept" for row in rows for name in names)
    assert set(rows[0].asDict()) == {*docs.columns, *names, *added}
    plain = operator(docs).collect()
    assert sorted(str([r[c] for c in docs.columns]) for r in rows) == sorted(
        str([r[c] for c in docs.columns]) for r in plain)
