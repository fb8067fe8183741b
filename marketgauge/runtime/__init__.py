"""What jobs need from the cluster: a session, size limits, its file system and its shared folder."""
