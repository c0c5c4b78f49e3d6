"""Command-line entry point."""

from weighbridge.cli import main

if __name__ == "__main__":
    main()
