import re
from pathlib import Path

from flockplan.queries.catalog import all_queries
from tests.helpers import TINY_TIMETABLE

README = Path(__file__).parents[1] / "README.md"


def test_every_query_is_listed():
    assert [
        name for name in all_queries() if f"| `{name}` |" not in README.read_text()
    ] == []


def test_python_examples_run(spark, tmp_path, capsys):
    (tmp_path / "timetable.txt").write_text("\n".join(TINY_TIMETABLE))
    for example in re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL):
        exec(
            example.replace("timetable.txt", f"{tmp_path}/timetable.txt"),
            {"spark": spark},
        )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|Ana|6:00|9:00|" in stdout
    assert "|press|[7,12]|0|" in stdout
