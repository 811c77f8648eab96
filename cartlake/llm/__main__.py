"""Entry point for ``python -m cartlake.llm``."""

from cartlake.llm.cli import main

if __name__ == "__main__":
    main()
