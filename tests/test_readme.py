"""Test that the README example runs as written."""

from __future__ import annotations

import re
from pathlib import Path

from tests.helpers import create_empty_landing


def test_readme_python_example(spark, tmp_path, capsys):
    create_empty_landing(tmp_path)
    # These invoices are synthetic test data.
    (tmp_path / "text/a").write_text("Sold to: Harbour Stores\nTotal (Rs.): 1,250.50")
    (tmp_path / "json/a").write_text('{"buyer": "Corner Shop", "total": 80}')
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    example = re.search("```python\n(.*?)```", readme, re.DOTALL)[1]
    exec(example, {"spark": spark, "root": tmp_path})
    stdout = capsys.readouterr().out
    assert "|Harbour Stores|1250.5|" in stdout and "Corner Shop" not in stdout
