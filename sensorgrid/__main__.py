"""Run a job: ``python -m sensorgrid --help``."""

from sensorgrid.cli import main

main()
