"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

The statements are an independent check on the Spark code and a concise description of each job's
output. They expect each stored table to be registered as a view of the same name, and may also
use ``requests`` and ``line_requests``, which are defined in ``inputs.sql``.
"""

from pathlib import Path

_PLANS = Path(__file__).parent


def load_statements(folder: Path = _PLANS) -> dict[str, str]:
    """Load each ``<topic>/<job>.sql`` in ``folder`` as a complete statement, keyed by job name."""
    inputs_sql = (_PLANS / "inputs.sql").read_text(encoding="utf-8")
    return {
        path.stem: f"{inputs_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(folder.glob("*/*.sql"))
    }
