from reelmart.cli import main

raise SystemExit(main())
