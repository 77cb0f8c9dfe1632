"""The corpus queries as commands: ``python -m lapledger.llm --help``."""

from lapledger.cli import main
from lapledger.llm import queries

if __name__ == "__main__":
    raise SystemExit(main(jobs={query.__name__: query for query in queries.QUERIES}))
