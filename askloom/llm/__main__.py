"""``python -m askloom.llm`` runs one of the training-data jobs by name."""

from askloom.cli import main
from askloom.llm import datasets, jobs

if __name__ == "__main__":
    main(modules=[jobs, datasets])
