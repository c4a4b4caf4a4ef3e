"""Entry point for ``python -m stationflow`` and ``spark-submit``."""

from stationflow.cli import main

raise SystemExit(main())
