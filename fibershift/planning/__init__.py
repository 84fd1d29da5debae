"""Plant capacity reporting, cutover sequencing and outlet assignment for unwired terminals."""
