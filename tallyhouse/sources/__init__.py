"""I/O for reading source extracts, persisting intermediate results and publishing outputs."""
