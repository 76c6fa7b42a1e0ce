"""Entry point for `python -m nearstay` and for `spark-submit`."""

from nearstay.cli import main

if __name__ == "__main__":
    main()
