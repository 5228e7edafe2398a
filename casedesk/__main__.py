"""Entry point for `python -m casedesk` and spark-submit."""

from casedesk.cli import main

main()
