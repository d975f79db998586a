"""Run a job from the command line: `python -m loglantern --help`."""

from loglantern.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
