"""Entry point for ``python -m tamiz`` and for ``spark-submit``."""

from tamiz.cli import main

raise SystemExit(main())
