"""Every job that has DuckDB SQL beside it returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import json
import os

import pytest

from disruptext.plans import history_jobs
from tests.conftest import data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_export_matches_as_objects(spark, folder):
    d = os.path.join(data_root(), folder)
    mine = {r[0]: json.loads(r[1]) for r in history_jobs.export_classifications_json(spark, d).collect()}
    ref = {r[0]: json.loads(r[1]) for r in duck(d).sql(history_jobs.EXPORT_CLASSIFICATIONS_JSON_SQL).fetchall()}
    assert mine == ref
    assert all(list(mine[k]) == list(ref[k]) for k in ref)
