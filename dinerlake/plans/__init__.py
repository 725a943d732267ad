"""Jobs that read a snapshot folder and return or write results."""
