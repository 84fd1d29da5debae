"""Source-to-target reconciliation and tracking of the target's state."""
