"""CSV reports on subscribers, the network plant and the target system."""
