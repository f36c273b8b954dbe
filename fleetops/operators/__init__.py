"""DataFrame -> DataFrame building blocks.  Every join, group and window keys
on ``server`` as well as the entity key."""
