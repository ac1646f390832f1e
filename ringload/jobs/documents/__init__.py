"""Jobs that write and read JSON documents."""
