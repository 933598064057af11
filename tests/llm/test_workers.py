"""Operators on workers that cannot import this package."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.append({root!r})
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from tillsight.llm import decontamination, language, licenses

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()

@F.udf("boolean")
def importable(x):
    from importlib.util import find_spec
    return find_spec("tillsight") is not None

assert not spark.range(1).select(importable("id")).first()[0]
text = "the quick brown fox jumps over the lazy dog while nobody looks at all. Licensed under the Apache License, Version 2.0"
docs = spark.createDataFrame([(i, text, "en") for i in range(8)], "doc_id long, text string, lang string")
items = spark.createDataFrame([(1, text[:60])], "item_id long, text string")
assert decontamination.leaked_passages(docs, items).count() == 8
assert licenses.license_notices(docs).count() >= 8
assert language.identify_languages(docs, steps=2).count() == 8
print("all ran")
"""


def test_workers_need_not_have_the_package(tmp_path):
    root = str(Path(__file__).resolve().parents[2])
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    script = tmp_path / "run.py"
    script.write_text(SCRIPT.format(root=root))
    done = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert "all ran" in done.stdout, done.stderr[-3000:]
