"""Entry point of `python -m marketframe`."""

from marketframe.cli import main

if __name__ == "__main__":
    main()
