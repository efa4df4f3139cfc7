"""``python -m rillet <command>``: see :mod:`rillet.cli`."""

from rillet.cli import main

main()
