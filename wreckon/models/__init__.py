"""Jobs that fit a statistical model to the crash records."""
