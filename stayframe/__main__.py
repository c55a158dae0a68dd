"""Run with `python -m stayframe`, or pass this file to `spark-submit`."""

from stayframe.cli import main

if __name__ == "__main__":
    main()
