"""Every batch plan equals its expected SQL, on the small tables and on the odd ones."""

from __future__ import annotations

import json

import pytest

from tests.oracle import assert_same, duck
from tripflow.plans import jobs
from tripflow.plans import expected_sql as R
from tripflow.streaming import jobs as message_jobs
from tripflow.streaming import expected_sql as M

PLANS = [(n[:-4].lower(), getattr(R, n), jobs) for n in dir(R) if n.endswith("_SQL")]
MESSAGES = [(n[:-4].lower(), getattr(M, n), message_jobs) for n in dir(M)
            if n.endswith("_SQL") and n != "DECODED_SQL"]
CASES = sorted(PLANS + MESSAGES, key=lambda c: c[0])


def _run(spark, root, name, sql, module):
    df = getattr(module, f"{name}_job")(spark, root)
    if df.columns == ["message"]:
        got = sorted(json.dumps(json.loads(r.message), sort_keys=True) for r in df.collect())
        expected = sorted(json.dumps(json.loads(r[0]), sort_keys=True) for r in duck(root).execute(sql).fetchall())
        assert got == expected
    else:
        assert_same(df, sql, root)


@pytest.mark.parametrize("name,sql,module", CASES, ids=[c[0] for c in CASES])
def test_small_tables(spark, tiny, name, sql, module):
    _run(spark, tiny, name, sql, module)


@pytest.mark.parametrize("name,sql,module", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd, name, sql, module):
    _run(spark, odd, name, sql, module)
