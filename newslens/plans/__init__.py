"""Named jobs over a folder of feed tables, and the batch report suite."""
