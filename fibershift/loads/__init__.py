"""Jobs that build documents from the source and post them to the target."""
