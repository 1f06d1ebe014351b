"""Output writers and their directory layouts."""
