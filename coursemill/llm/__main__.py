from coursemill.cli import main
from coursemill.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
