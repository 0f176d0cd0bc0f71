"""Entry point for ``python -m stencilmart`` and ``spark-submit``."""

from stencilmart.cli import main

if __name__ == "__main__":
    main()
