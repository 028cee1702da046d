"""The seven standard reports on the player graph, their output directories and their charts."""
