"""``python -m tallyhouse.llm JOB``: run a corpus job from the command line."""

from tallyhouse.cli import group_main

if __name__ == "__main__":
    group_main("llm")
