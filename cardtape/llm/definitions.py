"""DuckDB reference queries for the corpus jobs expressible in SQL, used by tests to verify them."""

from importlib.resources import files

_FOLDER = files("cardtape.llm") / "sql"

BENCHMARK_OVERLAP = (_FOLDER / "benchmark_overlap.sql").read_text(encoding="utf-8")
COLLOCATIONS = (_FOLDER / "collocations.sql").read_text(encoding="utf-8")
DUPLICATE_CLASSES = (_FOLDER / "duplicate_classes.sql").read_text(encoding="utf-8")
