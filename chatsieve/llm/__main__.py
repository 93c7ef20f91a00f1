"""Entry point of ``python -m chatsieve.llm``."""

from chatsieve.llm.cli import main

if __name__ == "__main__":
    main()
