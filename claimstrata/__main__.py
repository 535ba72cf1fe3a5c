"""Entry point for ``python -m claimstrata``."""

from claimstrata.cli import main

main()
