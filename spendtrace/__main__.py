"""Entry point for `python -m spendtrace`."""

from spendtrace.cli import main

if __name__ == "__main__":
    main()
