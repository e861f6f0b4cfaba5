"""Attribution of sales opportunities to marketing touches."""
