"""The stages wired together and the runnable jobs over a folder of raw feeds."""
