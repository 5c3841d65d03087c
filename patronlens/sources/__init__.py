"""I/O for reading inputs, materializing intermediate tables and publishing outputs."""
