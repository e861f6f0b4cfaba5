"""Identity stitching and maintenance of the device-to-person graph."""
