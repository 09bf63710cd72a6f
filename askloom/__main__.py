"""Command-line entry point: ``python -m askloom <job> <data_dir>``."""

from askloom.cli import main

if __name__ == "__main__":
    main()
