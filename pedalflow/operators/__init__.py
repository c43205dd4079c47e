"""Pure DataFrame transformations of the trip and station analyses."""
