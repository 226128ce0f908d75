"""``DataFrame`` transformations shared across jobs.

Each is designed for skewed inputs, where one hot key may hold a third of the rows, and documents
how it handles the skew.
"""
