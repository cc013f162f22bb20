"""Entry point for `python -m cardtape` and for `spark-submit`."""

from cardtape.cli import main

if __name__ == "__main__":
    main()
